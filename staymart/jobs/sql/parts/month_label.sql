if(grouping(month) = 1, 'ALL MONTHS', lpad(month::TEXT, 2, '0'))
