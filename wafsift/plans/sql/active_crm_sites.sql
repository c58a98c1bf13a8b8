SELECT DISTINCT link, domain FROM page_listings WHERE kind = 'CRM' AND NOT archived
