-- Active files whose name holds the manifest marker (case-sensitive).
SELECT id, projectId, parentId, modifiedOn FROM (
SELECT id, name, projectId, parentId, modifiedOn, currentVersion, dataFileSizeBytes, dataFileMD5Hex,
       dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
WHERE type = 'file'
  AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
) AS active
WHERE contains(name, 'synapse_storage_manifest')
