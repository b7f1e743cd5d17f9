"""``DataFrame -> DataFrame`` operators. Each returns a lazy plan; nothing is collected."""
