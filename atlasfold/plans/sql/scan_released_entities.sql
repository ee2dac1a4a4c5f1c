-- Release membership as stored, repeats and null keys included.
SELECT entityId, Data_Release, CDS_Release FROM released_entities
