"""Sources: the landing tables of delivered lines and the stored cleaned dataset."""
