-- Checksums shared by two or more active files.
WITH active AS (
SELECT id, name, projectId, parentId, modifiedOn, currentVersion, dataFileSizeBytes, dataFileMD5Hex,
       dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
WHERE type = 'file'
  AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
)
SELECT dataFileMD5Hex AS md5, count(*) AS n_files, list_sort(list(id)) AS ids,
       count(DISTINCT projectId) AS n_projects, coalesce(sum(dataFileSizeBytes), 0) AS total_bytes
FROM active WHERE dataFileMD5Hex IS NOT NULL
GROUP BY dataFileMD5Hex HAVING count(*) >= 2
