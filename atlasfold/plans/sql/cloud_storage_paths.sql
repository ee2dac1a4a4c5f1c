-- Object URL of every active file; null when a part is missing.
SELECT id,
       CASE WHEN contains(dataFileConcreteType, 'S3') THEN 's3://'
            WHEN dataFileConcreteType IS NOT NULL THEN 'gs://' END
       || dataFileBucket || '/' || dataFileKey AS Cloud_Storage_Path
FROM (
SELECT id, name, projectId, parentId, modifiedOn, currentVersion, dataFileSizeBytes, dataFileMD5Hex,
       dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
WHERE type = 'file'
  AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
) AS active
