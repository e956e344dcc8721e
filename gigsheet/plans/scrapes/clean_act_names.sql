-- Headliner and openers by the layout's rule, and the act.
-- uses: known_scrapes
WITH stripped AS (
    SELECT *,
        regexp_replace(name_text, '[^a-zA-Z\p{Nd}\s\v\x85\pZ:]', '', 'g') AS plain_name,
        regexp_replace(openers_text, '[^a-zA-Z\p{Nd}\s\v\x85\pZ:]', '', 'g') AS plain_openers,
        rtrim(replace(replace(plain_name, venue || ' Residency', ''), '(FINAL SHOW)', ''), e' \t')
            AS feed_name,
        rtrim(replace(replace(plain_openers, '✰ ✰ ✰ More info', ''), 'More info', ''), e' \t')
            AS feed_openers,
        if(layout = 'grid', regexp_split_to_array(name_text, '[:|–]')[1], name_text) AS title
    FROM known_scrapes
), named AS (
    SELECT capture_id, card_pos,
        CASE
            WHEN layout = 'feed' AND feed_name LIKE ':%' THEN feed_name
            WHEN layout = 'feed' THEN string_split(feed_name, ':')[1]
            WHEN layout IN ('grid', 'schedule') AND title <> '' THEN array_to_string(
                [upper(run[1]) || lower(run[2:]) FOR run IN
                    regexp_extract_all(title, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')],
                '')
            ELSE title
        END AS name,
        CASE
            WHEN layout <> 'feed' THEN openers_text
            WHEN feed_openers LIKE ':%' THEN feed_openers
            ELSE string_split(feed_openers, ':')[1]
        END AS openers
    FROM stripped
)
SELECT *, nullif(lower(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS act
FROM named
