-- However the shards arrived, the marts are those of a full rebuild.
SELECT * FROM {{nightly_mart_refresh}}
