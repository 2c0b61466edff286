"""Requirements planning: production runs, layered expansion and plan reports."""
