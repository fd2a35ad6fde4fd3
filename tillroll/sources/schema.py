"""Schemas for the eight invoice line columns, shared by batch and streaming jobs."""

# Maps column names to CSV header names, in file order.
CSV_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

LINE_COLUMNS = list(CSV_NAMES)

RAW_LINE_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
FEED_SCHEMA = f"chunk_id bigint, arrived_at timestamp, {RAW_LINE_SCHEMA}"
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, file_bytes binary"
)
