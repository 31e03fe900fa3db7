"""Reports on the stored model: revenue, stock, and sales excluded from revenue."""
