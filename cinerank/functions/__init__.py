"""Column expressions shared by the jobs: text keys, tokens, enums and scores."""
