"""Reading the lake's tables, landed API pages and the live paged API."""
