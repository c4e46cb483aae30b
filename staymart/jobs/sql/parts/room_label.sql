if(grouping(room_type) = 1, 'ALL ROOM TYPES', room_type)
