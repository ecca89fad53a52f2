WITH h AS (SELECT DISTINCT order_id, order_total FROM order_headers),
l AS (SELECT order_id, sum(line_total) AS lines_total FROM order_lines GROUP BY order_id)
SELECT h.order_id, h.order_total AS header_total, l.lines_total, h.order_total - l.lines_total AS difference
FROM h JOIN l ON h.order_id = l.order_id
WHERE h.order_total IS NULL OR l.lines_total IS NULL OR abs(h.order_total - l.lines_total) > 0.005
