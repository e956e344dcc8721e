-- Tiered shows for at most $20 in advance.
-- uses: cleaned_scrapes
SELECT capture_id, card_pos, venue, name_text AS name, date_text AS date,
    advanced_cost, dayof_cost, price AS advance_price
FROM cleaned_scrapes
WHERE layout = 'tiered' AND price <= 20
