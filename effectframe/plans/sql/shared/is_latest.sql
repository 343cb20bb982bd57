row_number() OVER (PARTITION BY row_id ORDER BY scraped_at DESC, scrape_id DESC) = 1
