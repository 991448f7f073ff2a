"""Dashboard KPIs, charts and filter options.

Reports take `sales`: either the `fact_sales` table or the valid rows of a sales log. Each report
joins only the catalogs it references, so a sale with an unknown vendor still counts toward
total revenue and toward its product.
"""
