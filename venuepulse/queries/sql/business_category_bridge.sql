SELECT * FROM bridge
