SELECT * FROM registry
