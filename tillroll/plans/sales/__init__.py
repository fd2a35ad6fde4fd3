"""Revenue and order reports: KPIs, breakdowns, trends and chart series."""
