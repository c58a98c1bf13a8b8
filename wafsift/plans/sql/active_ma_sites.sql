SELECT DISTINCT link, domain FROM page_listings WHERE kind = 'MA' AND NOT archived
