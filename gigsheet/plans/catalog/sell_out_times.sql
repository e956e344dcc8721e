-- When tiered shows that began on sale lost their cost text for good.
-- uses: sightings
WITH shows AS (
    SELECT venue_id, act, show_date,
        list(cost_text IS NOT NULL ORDER BY capture_id DESC) AS on_sale,
        list(captured_at ORDER BY capture_id DESC) AS seen
    FROM sightings
    WHERE layout = 'tiered'
    GROUP BY ALL
)
SELECT venue_id, act, show_date, seen[-1] AS on_sale_at, NOT on_sale[1] AS sold_out,
    CASE WHEN sold_out THEN seen[list_position(on_sale, true) - 1] END AS sold_out_at,
    floor((epoch_us(sold_out_at) - epoch_us(on_sale_at)) / 3600000000)::BIGINT AS hours_to_sell_out,
    (show_date - sold_out_at::DATE)::INTEGER AS days_before_show
FROM shows
WHERE on_sale[-1]
