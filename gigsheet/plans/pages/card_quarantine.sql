-- The cards that lack a required field.
SELECT page_id, card_pos, venue_id, layout, missing
FROM extracted_cards
WHERE missing <> []
