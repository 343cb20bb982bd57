['Below 50,000', '50,000 - 100,000', '100,000 - 250,000', '250,000 - 500,000', '500,000 - 1 million',
 'Above 1 million units sold'][sales_rank]
