WITH full_rows AS (
    SELECT * FROM released_entities WHERE Data_Release IS NOT NULL AND CDS_Release IS NOT NULL
), conflicting AS (
    SELECT DISTINCT a.entityId
    FROM full_rows a JOIN full_rows b USING (entityId)
    WHERE a.Data_Release <> b.Data_Release AND a.CDS_Release <> b.CDS_Release
), listed AS (
    SELECT entityId,
           list_sort(list(DISTINCT Data_Release)) AS data_releases,
           list_sort(list(DISTINCT CDS_Release)) AS cds_releases
    FROM full_rows GROUP BY entityId
), counted AS (
    SELECT entityId, count(*) AS n_rows FROM released_entities GROUP BY entityId
)
SELECT entityId, data_releases, cds_releases, n_rows
FROM conflicting JOIN listed USING (entityId) JOIN counted USING (entityId)
