"""The athlete-entry curation job, its reports and analyses."""
