WITH $ingested
FROM staged
