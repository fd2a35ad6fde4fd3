-- uses: parsed_lines
WITH history AS (
    SELECT
        *,
        try_strptime(raw.invoice_date, [
            '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y',
            '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS other_date
    FROM parsed_lines
    WHERE origin = 'history'
),
invoices AS (
    SELECT
        invoice_no, min(other_date) AS agreed_date, min(customer_id) AS agreed_customer,
        min(country) AS agreed_country
    FROM history
    GROUP BY invoice_no
    HAVING greatest(
        count(DISTINCT other_date::DATE), count(DISTINCT customer_id), count(DISTINCT country)) <= 1
),
names AS (
    SELECT stock_code, description AS usual_name
    FROM history
    WHERE trim(description, ' ') <> ''
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
),
readings AS (
    SELECT
        *,
        regexp_extract(raw.quantity, '^ *([+-]?[0-9]+) *pcs *$', 1) AS bare_quantity,
        regexp_replace(
            regexp_replace(raw.unit_price, '^ *£', ''),
            '^(-?[0-9]{1,3})\.([0-9]{3},[0-9]+)$', '\1\2') AS bare_price
    FROM history
    LEFT JOIN invoices USING (invoice_no)
    LEFT JOIN names USING (stock_code)
),
repairs AS (
    SELECT
        raw,
        if(description IS NULL, usual_name, NULL) AS new_description,
        if(try_cast(bare_quantity AS INTEGER) IS NULL, NULL, bare_quantity) AS new_quantity,
        if(invoice_date IS NULL,
            strftime(coalesce(other_date, agreed_date), '%d/%m/%Y %H:%M'), NULL) AS new_date,
        if(unit_price IS NULL AND isfinite(try_cast(replace(bare_price, ',', '.') AS DOUBLE)),
            bare_price, NULL) AS new_price,
        if(customer_id IS NULL, agreed_customer, NULL) AS new_customer,
        if(country IS NULL, agreed_country, NULL) AS new_country,
        coalesce(NOT is_cancelled AND customer_id IS NOT NULL AND description IS NOT NULL
            AND quantity > 0 AND unit_price > 0, false) AS counted,
        struct_pack(
            invoice_no, stock_code, is_cancelled,
            description := coalesce(description, usual_name),
            quantity := coalesce(quantity, try_cast(bare_quantity AS INTEGER)),
            moment := strftime(coalesce(other_date, agreed_date), '%d/%m/%Y %H:%M'),
            price := coalesce(unit_price, replace(new_price, ',', '.')::DOUBLE),
            customer := coalesce(customer_id, agreed_customer),
            country := coalesce(country, agreed_country)) AS mended,
        count(*) AS copies
    FROM readings
    GROUP BY ALL
)
SELECT
    raw.invoice_no AS invoice_no,
    raw.stock_code AS stock_code,
    coalesce(new_description, raw.description) AS description,
    coalesce(new_quantity, raw.quantity) AS quantity,
    coalesce(new_date, raw.invoice_date) AS invoice_date,
    coalesce(new_price, raw.unit_price) AS unit_price,
    coalesce(new_customer, raw.customer_id) AS customer_id,
    coalesce(new_country, raw.country) AS country,
    copies,
    concat_ws(', ',
        if(new_description IS NULL, NULL, 'description'),
        if(new_quantity IS NULL, NULL, 'quantity'),
        if(new_date IS NULL, NULL, 'invoice_date'),
        if(new_price IS NULL, NULL, 'unit_price'),
        if(new_customer IS NULL, NULL, 'customer_id'),
        if(new_country IS NULL, NULL, 'country')) AS repaired,
    CASE
        WHEN bool_or(counted) OVER (PARTITION BY mended) THEN 'replace'
        WHEN NOT mended.is_cancelled AND mended.customer IS NOT NULL
            AND mended.description IS NOT NULL AND mended.quantity > 0 AND mended.price > 0 THEN 'add'
        ELSE 'none'
    END AS action,
    raw.description AS original_description,
    raw.quantity AS original_quantity,
    raw.invoice_date AS original_invoice_date,
    raw.unit_price AS original_unit_price,
    raw.customer_id AS original_customer_id,
    raw.country AS original_country
FROM repairs
WHERE repaired <> ''
