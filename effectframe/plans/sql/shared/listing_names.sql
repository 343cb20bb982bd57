'name', 'platform', 'year_of_release', 'genre', 'publisher', 'na_sales', 'eu_sales', 'jp_sales', 'other_sales',
'global_sales', 'critic_score', 'critic_count', 'user_score', 'user_count'
