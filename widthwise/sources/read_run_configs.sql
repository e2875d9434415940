SELECT * FROM configs
