"""The jobs. Each query function takes a session and a tables folder and
returns a DataFrame; ``run_*`` / ``write_*`` functions write files."""
