if(grouping(year) = 1, 'ALL YEARS', year::TEXT)
