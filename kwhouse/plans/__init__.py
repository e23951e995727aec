"""Jobs: each public function takes a session and the folder holding the
input tables and returns a DataFrame.  Jobs that load or store something
write under the shared work folder (see ``kwhouse.session``)."""
