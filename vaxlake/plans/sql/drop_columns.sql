WITH {{readings}}
SELECT * FROM readings
