WITH $stratified
SELECT row_id, stratum, is_test FROM split
