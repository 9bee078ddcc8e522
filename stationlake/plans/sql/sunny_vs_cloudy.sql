SELECT * FROM sunshine_classes
