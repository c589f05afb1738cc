"""Raw inputs stored line by line: ticket CSV drops and the postal directory."""
