"""Jobs that turn raw text, web pages, embeddings and chat logs into training data."""
