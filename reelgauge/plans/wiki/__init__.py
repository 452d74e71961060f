"""Transform semi-structured records from scraped wiki pages into one typed row per film."""
