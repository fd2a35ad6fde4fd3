-- uses: clean_lines, cancelled_lines
SELECT
    cancelled.invoice_no,
    cancelled.stock_code,
    cancelled.customer_id,
    cancelled.invoice_date,
    cancelled.units,
    bought.invoice_no AS purchase_invoice_no,
    bought.invoice_date AS purchase_date,
    (cancelled.invoice_date::DATE - bought.invoice_date::DATE)::INTEGER AS days_since
FROM (SELECT *, row_number() OVER () AS line FROM cancelled_lines) AS cancelled
LEFT JOIN clean_lines AS bought
    ON bought.customer_id = cancelled.customer_id
    AND bought.stock_code = cancelled.stock_code
    AND bought.invoice_date <= cancelled.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY bought.invoice_date DESC, bought.invoice_no DESC NULLS LAST
) = 1
