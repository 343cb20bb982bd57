make_timestamp(epoch_us(scraped_at))::DATE
