SELECT * FROM {degrees}
