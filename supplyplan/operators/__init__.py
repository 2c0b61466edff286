"""DataFrame operators: catalog, sites, exports, orders, netting and reports."""
