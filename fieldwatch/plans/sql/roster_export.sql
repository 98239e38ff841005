SELECT extid FROM participants
