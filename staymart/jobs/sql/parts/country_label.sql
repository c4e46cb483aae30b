if(grouping(country) = 1, 'ALL COUNTRIES', country)
