SELECT * FROM destinations
