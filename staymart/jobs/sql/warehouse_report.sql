SELECT * FROM $occupancy_by_country
