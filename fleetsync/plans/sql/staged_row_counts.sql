SELECT 'catalog_status' AS dataset, count(*) AS rows FROM catalog
UNION ALL SELECT 'catalog_languages', count(*) FROM catalog
UNION ALL SELECT 'environments', count(*) FROM environments WHERE environment IS NOT NULL
