"""DataFrame-to-DataFrame operators; each returns a lazy plan and starts no job
unless its docstring says it checks a size first."""
