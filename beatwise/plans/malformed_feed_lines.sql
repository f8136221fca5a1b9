-- needs: classified_feed_lines
SELECT file_name, line_no, line, reason FROM classified_feed_lines WHERE reason IS NOT NULL
