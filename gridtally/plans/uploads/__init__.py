"""Reports on the plan uploads and case files of funded broadband projects."""
