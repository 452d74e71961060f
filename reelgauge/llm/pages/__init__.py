"""Main-text extraction from web pages using a recurrent block labeller."""
