"""Company selection and planning of pending data requests."""
