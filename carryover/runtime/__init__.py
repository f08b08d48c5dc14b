"""What jobs need from the cluster: a session, its settings, files, scratch space and threads."""
