-- The price text in each ticket page's latest capture.
SELECT url, page_id, price_text
FROM extracted_prices
QUALIFY page_id = max(page_id) OVER (PARTITION BY url)
