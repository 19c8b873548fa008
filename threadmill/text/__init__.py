"""Issue text processing jobs: cleaning, transcripts and chat model inference."""
