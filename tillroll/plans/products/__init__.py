"""Product analytics: sales, catalog, pricing and market basket analysis."""
