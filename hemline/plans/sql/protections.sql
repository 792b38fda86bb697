-- One row per listed brand and class.
SELECT brand_subcat, bool_or(protected) AS protected FROM protected_subcats GROUP BY brand_subcat
