"""Finding and redacting email addresses, IP addresses, card numbers and phone numbers, in DataFrame functions alone."""
