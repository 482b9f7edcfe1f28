"""Build reports from shortlists: messages, delivery order and attachments."""
