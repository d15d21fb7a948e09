SELECT DISTINCT category FROM bridge
