-- uses: group_flows
SELECT * EXCLUDE (counting, week_no) FROM group_flows WHERE counting = 'listed'
