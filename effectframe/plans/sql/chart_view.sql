WITH $loaded
SELECT row_id, name, platform, year_of_release, na_sales FROM loaded
