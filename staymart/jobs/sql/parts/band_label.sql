if(grouping(band) = 1, 'ALL RATING GROUPS', band)
