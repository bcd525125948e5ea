-- Verified sales at any price. The day is null where the date is null or unreadable.
SELECT s.*, d.day
FROM fairfax_sales s
LEFT JOIN {{slash_dates}} d ON d.text = s.saledt
WHERE saleval_desc = 'Valid and verified sale'
