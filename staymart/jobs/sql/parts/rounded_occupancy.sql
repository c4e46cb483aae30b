round(avg(occupancy)::DECIMAL(38, 10), 2)::DOUBLE
