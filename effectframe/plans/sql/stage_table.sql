WITH $staged
FROM staged
