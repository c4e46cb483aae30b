if(grouping(listing_type) = 1, 'ALL TYPES', listing_type)
